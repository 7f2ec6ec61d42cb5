-- uses: strategy_by_era
SELECT *, unnest(['all', era]) AS selection FROM strategy_by_era
