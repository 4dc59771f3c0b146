"""DataFrame transformations that can be chained with ``DataFrame.transform``."""
