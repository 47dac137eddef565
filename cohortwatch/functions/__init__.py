"""Column expressions for text handling, risk levels and the course and GPA decision rules."""
