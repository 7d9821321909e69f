"""DataFrame transformations and the estimators that fit them."""
