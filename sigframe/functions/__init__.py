"""Column expressions shared by every operator: calendar columns, signal
typing, coin keys and record ids."""
