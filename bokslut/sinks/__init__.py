"""Writers of the report files (CSV, UTF-8 and code page 437 text) and their read-back."""
