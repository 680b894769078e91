SELECT (COLUMNS(*)).$cleaned AS '\0' FROM kept_raw
