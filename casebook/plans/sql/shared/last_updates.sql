FROM usable_updates
QUALIFY row_number() OVER (PARTITION BY nu_notificacao ORDER BY changed_at DESC, update_id DESC) = 1
