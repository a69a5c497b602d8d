"""End-to-end jobs: profile build, scoring runs, calibration reports and publishing."""
