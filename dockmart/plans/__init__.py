"""Multi-step jobs: loading runs, the refresh, audit and publish."""
