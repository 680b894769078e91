"""Schema, loading, validation and reports for the register of adverse events after vaccination."""
