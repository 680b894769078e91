SELECT ano, grave, nao_grave FROM yearly_severity
