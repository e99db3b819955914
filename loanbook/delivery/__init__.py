"""Document delivery to external services: payload layout, transports and request dispatch."""
