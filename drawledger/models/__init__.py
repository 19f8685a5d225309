"""Statistical baselines that help auditors prioritize their investigations."""
