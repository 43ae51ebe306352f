"""DataFrame-to-DataFrame operators: journal, ledger, statements, VAT, objects, vouchers, audits."""
