"""Column helpers: scalar parsing and formatting, and array encoders."""
