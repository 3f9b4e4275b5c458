"""Budget accounting based on dated postings: ledgers, statements and overdraft warnings."""
