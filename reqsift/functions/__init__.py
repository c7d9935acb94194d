"""Column expressions: white space, labels, lexical features and n-gram analyzers."""
