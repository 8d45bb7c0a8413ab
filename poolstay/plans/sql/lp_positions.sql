-- uses: lp_lifetimes, assign_cohorts
SELECT lp_lifetimes.*, lp_cohort FROM lp_lifetimes JOIN assign_cohorts USING (chain_name, pool_address, owner)
