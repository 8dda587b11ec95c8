"""DataFrame-to-DataFrame operators; each serves batch tables and streams alike."""
