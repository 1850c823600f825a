"""DataFrame operators: transformation functions and fitted transformers."""
