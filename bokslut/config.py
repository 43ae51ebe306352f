"""Account classes, VAT accounts and tolerances used by the reports."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class LedgerConfig:
    """Report parameters.

    The defaults follow the Swedish BAS chart as the reports use it: codes
    below 3000 are balance-sheet accounts (below 2000 the first summary group,
    2000 to 2999 the second), codes from 3000 up are profit-and-loss accounts.
    """

    # VAT accounts reported per month: 1650 VAT receivable, 2611/2612/2614
    # output VAT, 2641/2645 input VAT, 2650 VAT settlement.
    vat_codes: tuple[int, ...] = (1650, 2611, 2612, 2614, 2641, 2645, 2650)
    # Output and input VAT of the quarterly return; a transaction on a settlement account pays an earlier return.
    output_vat_codes: tuple[int, ...] = (2611, 2612, 2614)
    input_vat_codes: tuple[int, ...] = (2641, 2645)
    settlement_codes: tuple[int, ...] = (1650, 2650)
    # Cash and bank accounts, first and last.
    cash_codes: tuple[int, int] = (1900, 1999)
    # First profit-and-loss code; everything below is a balance account.
    result_from: int = 3000
    # Upper end (exclusive) of the first balance summary group.
    first_group_below: int = 2000
    # A voucher whose lines sum to more than this, in absolute value, is reported.
    imbalance_tolerance: Decimal = Decimal("0.001")


DEFAULT_CONFIG = LedgerConfig()
