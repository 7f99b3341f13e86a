"""Reports and audits over the warehouse layers, implemented as DataFrame transformations."""
