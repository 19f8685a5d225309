"""Sales, bet and stock reports."""
