"""Statistical models fitted to the register."""
