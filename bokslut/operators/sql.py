"""Complete DuckDB statements: the shared ledger WITH clause plus one final query."""

from bokslut.operators.journal_sql import BOOK_LEDGER_CTE


def with_ledger(statement: str) -> str:
    """A full statement over the raw tables, registered as views under their names."""
    return BOOK_LEDGER_CTE + statement
