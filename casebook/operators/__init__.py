"""Generic DataFrame operators parameterized by column name."""
