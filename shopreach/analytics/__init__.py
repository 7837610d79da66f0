"""Campaign, messaging and shopping analytics built on the cleaned data."""
