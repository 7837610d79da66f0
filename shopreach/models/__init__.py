"""Three data models for the same shop data: relational tables, nested documents and a property graph."""
