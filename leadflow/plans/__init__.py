"""Jobs and reports over the CRM tables, each a function of (spark, location)."""
