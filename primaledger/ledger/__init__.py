"""Cross-country ledgers, with one amount per company, period, line of business and account."""
