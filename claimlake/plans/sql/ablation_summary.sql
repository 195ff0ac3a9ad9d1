-- Mean of every score per candidate with counts, failures, tokens and latency.
WITH {published}
SELECT candidate, metric, mean_value, n_measured, failures, mean_tokens, mean_latency_ms FROM summary
