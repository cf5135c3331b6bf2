"""Reports and audits over the stored tables, implemented as DataFrame transformations."""
