"""Portfolio analytics: the month-end loan book, stage transitions and loan outcomes."""
