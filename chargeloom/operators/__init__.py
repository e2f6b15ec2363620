"""DataFrame transformations for delivered files. None of them writes output."""
