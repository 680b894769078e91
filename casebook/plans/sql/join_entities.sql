FROM evento
LEFT JOIN vacina USING (nu_notificacao)
LEFT JOIN medicamento USING (nu_notificacao)
LEFT JOIN paciente USING (nu_notificacao)
LEFT JOIN localidade USING (nu_notificacao)
