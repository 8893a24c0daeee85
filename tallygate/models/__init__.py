"""ML models that help analysts triage findings. Gate decisions never depend on them."""
