"""Query plans: reports, the fact publish plan and the warehouse build."""
