"""Column expressions shared by the operators: time arithmetic, strict parsing, emails, text, masks."""
