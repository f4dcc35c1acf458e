"""Map-side plans: lane graph construction, graph analytics, map matching, job bundles."""
