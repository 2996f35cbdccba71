"""Player reports on the body-mass index (BMI)."""
