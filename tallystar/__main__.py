from tallystar.cli import main

raise SystemExit(main())
