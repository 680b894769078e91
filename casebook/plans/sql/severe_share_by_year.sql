FROM yearly_severity
