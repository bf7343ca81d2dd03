"""DataFrame-to-DataFrame operators: the transform and the skew-safe primitives it is built on."""
