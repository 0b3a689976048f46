SELECT * FROM domain_counts WHERE domain IN (SELECT domain_name FROM watched_domains)
