from tickertone.cli import main

raise SystemExit(main())
