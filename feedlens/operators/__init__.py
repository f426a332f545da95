"""DataFrame-to-DataFrame operators; each is a composition of Spark's
built-in relational operators."""
