"""Support reports: ticket spikes, release incidents and backlog."""
