"""Table builders and jobs: staging, marts, refresh, reports and models."""
