"""Column expressions shared by the operators: text cleaning, date reading, sales measures."""
