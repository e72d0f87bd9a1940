"""DataFrame plans of the roll extract, the address match, account numbering and reports."""
