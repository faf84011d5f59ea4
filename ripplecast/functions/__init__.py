"""Column expressions for counts, date parts, text signals, n-grams and the evaluation metric."""
