"""DataFrame-to-DataFrame transformations. Callers are responsible for sources and sinks."""
