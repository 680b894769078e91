SELECT (COLUMNS(*)).$present AS '\0' FROM (FROM flat_register WHERE NOT nu_notificacao.$is_corrupt)
