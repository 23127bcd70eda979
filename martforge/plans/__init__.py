"""Models and reports: staging, marts, the warehouse build, analytics and checks."""
