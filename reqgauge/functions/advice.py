"""Recommendation text for each report finding, kept in one place so teams can customize it."""

RECOMMENDATIONS = {
    # System-wide SLA
    "High SLA breach rate": "Index and simplify the queries of the slowest endpoints now.",
    "Moderate SLA breach rate": "Go through the slow endpoints and cache what they repeat.",
    "SLA mostly stable": "Leave the tuning as it is and keep watching.",
    # Individual requests
    "Slow query": "Rewrite the work behind this request and cache its result.",
    "High load query": "Give this query an index and a narrower filter.",
    "Complex query": "Answer this request with fewer joins.",
    # Failing endpoints
    "Error handling issue": "Trace the failures through the service and what it calls.",
    "Latency + reliability issue": "Speed up its queries and give callers a fallback.",
    "Stable error profile": "This endpoint can wait.",
    # Endpoint health
    "High error endpoint": "Find the code that fails most often and fix it.",
    "High SLA breach endpoint": "Index what it filters on so that it scans less.",
    "Slow endpoint": "Profile the handler and cache its responses.",
    "Endpoint stable": "Leave this endpoint as it is.",
    # Endpoint query complexity
    "High table scan pressure": "Index its filters and fetch only the rows that it needs.",
    "Join-heavy query pattern": "Serve it from a table that is joined in advance.",
    "Query complexity acceptable": "Its queries can stay as they are.",
    # Endpoint optimizations
    "index": "Index the columns that its queries filter on.",
    "simplify_joins": "Join fewer tables, or join them in advance.",
    "refactor": "Rework the handler, since database work does not explain its time.",
    "cache": "Cache its successful responses, if callers may share them.",
    "monitor": "Keep an eye on this endpoint.",
    # Hourly and per-minute traffic
    "Peak-hour overload": "Add capacity and warm the caches before this hour.",
    "Error spike hour": "Look for releases or jobs that run at this hour.",
    "Normal hour": "This hour needs nothing.",
    "Traffic burst causing latency": "Absorb such bursts with more capacity or a cache.",
    "Error spike in minute bucket": "See what was released or went down in this minute.",
    "Normal minute bucket": "This minute needs nothing.",
    # Rejected records
    "status": "Have the source map its status codes to 200, 404 and 500.",
    "execution": "Repair the timer that measures requests at the source.",
    "endpoint": "Have the source log a valid path with every request.",
    "other": "Read some of these payloads to see what the source gets wrong.",
    # Ingestion freshness
    "NO_RUN_HISTORY": "Load a first file.",
    "HEALTHY": "Loading is on time and needs nothing.",
    "DELAYED": "See whether loads still start on schedule or are queueing.",
    "CRITICAL_DELAY": "Call whoever is on duty, make sure that files arrive and restart loading.",
}
