SELECT nu_notificacao.$cleaned AS cleaned_key, * FROM flat_register WHERE nu_notificacao.$is_corrupt
