"""Column helpers shared by operators: text folding, placeholders, calendar years."""
