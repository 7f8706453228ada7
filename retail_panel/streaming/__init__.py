"""Structured Streaming versions of the enrichment, the store-day and city
totals, and sales-line validation.  Progress lives in each query's
checkpoint folder, so a stopped job resumes where it left off."""
