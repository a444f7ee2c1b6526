"""End-to-end jobs: staging, the panel build, the explorer, and the runnable job catalogue."""
