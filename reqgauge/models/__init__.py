"""Models trained on the request log: latency costs, breach risk, traffic and endpoint groups."""
