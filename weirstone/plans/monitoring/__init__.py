"""Web server monitoring: traffic rates and alerts, execution times from logs, and availability."""
