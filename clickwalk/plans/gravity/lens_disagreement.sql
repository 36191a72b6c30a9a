-- uses: kappa_sensitivity
SELECT scope, page, visits, fate.gravity AS fate_gravity, event.gravity AS event_gravity,
       fate.place AS fate_place, event.place AS event_place, event.place - fate.place AS places_apart
FROM kappa_sensitivity fate JOIN kappa_sensitivity event USING (scope, kappa, page, visits)
WHERE kappa = 2 AND fate.lens = 'fate' AND event.lens = 'event'
