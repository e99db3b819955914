"""Complete statements: on demand, incremental and in the partner's format."""
