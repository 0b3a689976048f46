SELECT * FROM domain_counts ORDER BY links DESC, domain LIMIT 20
