"""Column expressions for reading and labelling raw trip fields."""
