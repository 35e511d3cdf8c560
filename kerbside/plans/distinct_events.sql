-- Each event once.
SELECT DISTINCT * FROM ($described_events)
