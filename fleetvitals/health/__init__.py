"""Health checks on the current state of the fleet, based on its workbooks and latest exports."""
