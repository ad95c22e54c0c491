"""Column expressions for time and road arithmetic, tokenization and report line parsing."""
