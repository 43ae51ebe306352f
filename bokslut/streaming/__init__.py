"""Keep the ledger and its reports current while transactions and splits arrive as streams."""
