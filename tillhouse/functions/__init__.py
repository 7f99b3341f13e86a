"""Column expressions for parsing raw strings, splitting CSV lines and assigning customer value segments."""
