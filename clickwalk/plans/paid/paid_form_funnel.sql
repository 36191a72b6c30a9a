-- uses: paid_funnel_variants
SELECT * EXCLUDE (variant) FROM paid_funnel_variants WHERE variant = 'form'
